import sys

from migration_lens.cli import main

sys.exit(main())
