import sys

from backpay.cli import main

sys.exit(main())
