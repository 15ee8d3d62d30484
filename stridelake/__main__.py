import sys

from stridelake.cli import main

sys.exit(main())
