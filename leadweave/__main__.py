"""Entry point for ``python -m leadweave <job> ...``."""

import sys

from leadweave.cli import main

sys.exit(main())
