"""A Spark lakehouse for daily cryptocurrency market snapshots, from raw quotes to dashboards."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
