import sys

from countwise.cli import main

sys.exit(main())
