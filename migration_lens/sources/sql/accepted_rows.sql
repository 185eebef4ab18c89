SELECT * FROM cleaned_rows WHERE len(missing) = 0
