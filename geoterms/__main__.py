"""CLI entry point for ``python -m geoterms`` and ``spark-submit``."""

from geoterms.cli import main

if __name__ == "__main__":
    main()
