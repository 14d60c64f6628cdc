"""CLI entry point for ``python -m lessontrail`` and ``spark-submit``."""

from lessontrail.cli import main

main()
