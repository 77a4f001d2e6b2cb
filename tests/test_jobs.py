"""Jobs over the small tables whose effect is more than the rows they return."""

import logging

from sample_tables import data_dir
from dimforge.plans import jobs
from dimforge.tables import read_table


def test_the_number_of_removed_repeats_is_logged(spark, caplog):
    tables = data_dir("sf0.001")
    with caplog.at_level(logging.INFO, logger=jobs.__name__):
        left = jobs.run_drop_exact_duplicates(spark, tables).count()
    removed = read_table(spark, tables, "lead_landing").count() - left
    assert removed > 0 and f"{removed} exact repeats removed" in caplog.text
