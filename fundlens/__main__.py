"""Run a named job: ``python -m fundlens <job> <data_dir> [--out folder]``."""

import sys

from fundlens.cli import main

sys.exit(main())
