"""Entry point for ``python -m kerbline`` and ``spark-submit``."""

from kerbline.cli import main

if __name__ == "__main__":
    main()
