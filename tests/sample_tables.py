"""Where the tests find the tables of each scale."""

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
