"""Entry point for `python -m lessonlake`."""

import sys

from lessonlake.cli import main

sys.exit(main())
