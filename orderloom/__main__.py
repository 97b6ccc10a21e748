import sys

from orderloom.cli import main

sys.exit(main())
