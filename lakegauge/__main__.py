"""Entry point for `python -m lakegauge`."""

from lakegauge.cli import main

if __name__ == "__main__":
    main()
