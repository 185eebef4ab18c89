"""Team Foundation Version Control (TFVC): report sheets, change log replay and file history."""
