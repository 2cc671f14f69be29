"""DataFrame operators: landing, metrics, changelogs, indexes, boards, submissions."""
