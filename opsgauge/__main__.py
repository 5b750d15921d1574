import sys

from opsgauge.cli import main

sys.exit(main())
