"""``python -m posada``: see ``posada.cli``."""

import sys

from posada.cli import main

sys.exit(main())
