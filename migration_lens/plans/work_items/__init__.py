"""Work items: report sheets, mapping, history, links and pre-migration checks."""
