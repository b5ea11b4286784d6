import sys

from watchlist_spark.cli import main

sys.exit(main())
