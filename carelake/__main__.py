import sys

from carelake.cli import main

sys.exit(main())
