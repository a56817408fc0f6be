import sys

from leadtrail.cli import main

sys.exit(main())
