import sys

from firmtrace.cli import main

sys.exit(main())
