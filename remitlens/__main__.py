"""Entry point for ``python -m remitlens`` and for ``spark-submit remitlens/__main__.py``."""

from remitlens.cli import main

raise SystemExit(main())
