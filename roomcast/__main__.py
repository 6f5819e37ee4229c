"""Entry point for ``python -m roomcast``; this file can also be passed to ``spark-submit``."""

from roomcast.cli import main

if __name__ == "__main__":
    main()
