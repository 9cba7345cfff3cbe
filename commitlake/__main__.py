import sys

from commitlake.cli import main

sys.exit(main())
