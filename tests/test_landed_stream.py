"""The stream of landed transaction files ends equal to cleaning them all at once."""

from pyspark.sql import functions as F

from fundlake.plans import landed_data
from fundlake.sources.raw import read_raw
from fundlake.streaming import landed_transactions as stream


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_any_order_restart_and_second_delivery(spark, sf001, tmp_dir):
    landed = read_raw(spark, sf001, "landed_files")
    late = F.col("file_id") % 2 == 0
    args = (f"{tmp_dir}/in/*", f"{tmp_dir}/store", f"{tmp_dir}/checkpoint", 1)
    landed.where(late).coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    stream.stream_landed_transactions(spark, *args)
    # The rest lands after a stop, with everything delivered a second time.
    landed.coalesce(1).write.parquet(f"{tmp_dir}/in/b")
    got = stream.stream_landed_transactions(spark, *args)
    files = landed_data.match_files(landed).checkpoint()
    whole = landed_data.clean_landed_transactions(files)
    assert whole.count() > 0
    _same(got, whole.select(*got.columns))
    _same(stream.stored_landed_rejects(spark, args[1]), landed_data.landed_transaction_rejects(files))
    _same(stream.stored_unusable_files(spark, args[1]), landed_data.unusable_files(files, stream.DATASET))
    # A batch that is run again replaces its own output.
    stream.merge_landed_files(landed.where(late), 0, args[1])
    _same(stream.stored_landed_transactions(spark, args[1]), whole.select(*got.columns))
