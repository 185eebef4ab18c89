"""Git repositories: report sheets, history, storage and mirroring."""
