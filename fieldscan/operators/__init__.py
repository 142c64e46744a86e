"""Table-level steps (``DataFrame -> DataFrame``) of the diagnosis pipeline and its reports."""
