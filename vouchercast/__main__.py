"""The entry point for ``python -m vouchercast`` and ``spark-submit``."""

from vouchercast.cli import main

if __name__ == "__main__":
    main()
