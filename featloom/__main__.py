"""``python -m featloom <job> <data_dir> ...`` runs :mod:`featloom.cli`."""

import sys

from featloom.cli import main

sys.exit(main())
