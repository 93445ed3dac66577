"""Block-by-block merging of batches equals computing over all readings at once."""

from cellgrid.operators import motion
from cellgrid.operators.cleaning import clean_readings
from cellgrid.operators.resample import resample_pivot
from cellgrid.sources.readings import scan_readings
from cellgrid.streaming.blocks import STATISTICS_COLUMNS, BlockStore, merge_batch
from tests.conftest import same_rows


def test_batches_in_any_time_order_merge_to_the_batch_result(spark, data_root, tmp_path):
    clean = clean_readings(scan_readings(spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")))
    store = BlockStore(spark, str(tmp_path / "blocks"))
    batches = clean.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
    for batch in batches + batches[:1]:            # the last one replays a batch
        merge_batch(spark, batch, store, block_us=30_000)
    expected_features = motion.motion_features(resample_pivot(clean))
    got = store.features.read(columns=expected_features.columns)
    same_rows(got.collect(), expected_features.collect())
    expected_stats = motion.run_statistics(resample_pivot(clean))
    same_rows(store.statistics.read(columns=STATISTICS_COLUMNS).collect(), expected_stats.collect())
