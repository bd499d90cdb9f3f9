"""Jobs that compose operators into pipelines that read and write tables."""
