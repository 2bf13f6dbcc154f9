import os

import pyarrow.parquet as pq
import pytest

from adcohort import jobs

from fixtures import as_rows, golden_inputs


@pytest.mark.parametrize("job", [jobs.micro_batch_stream, jobs.event_ingest, jobs.running_counter])
def test_streams_read_a_message_table_of_several_files(spark, scratch, job):
    messages = golden_inputs(spark).app_events
    messages.repartition(3).write.parquet(f"{scratch}/several/app_events.parquet")
    os.mkdir(f"{scratch}/one")
    pq.write_table(messages.toArrow(), f"{scratch}/one/app_events.parquet")
    rows = as_rows(job(spark, f"{scratch}/several"))
    assert rows and rows == as_rows(job(spark, f"{scratch}/one"))
