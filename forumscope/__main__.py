"""Entry point for ``python -m forumscope`` and ``spark-submit``."""

from forumscope.cli import main

if __name__ == "__main__":
    main()
