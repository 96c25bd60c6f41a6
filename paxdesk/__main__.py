"""Entry point for ``python -m paxdesk`` and spark-submit."""

from paxdesk.cli import main

if __name__ == "__main__":
    main()
