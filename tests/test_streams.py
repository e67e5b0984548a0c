import os

from pyspark.sql import functions as F
from mensura.sources import tables as T


def test_landing_stream_equals_batch_ingest(spark, data_root, workdir):
    from mensura.plans import workbooks
    from mensura.streaming import landing as LS

    root = os.path.join(data_root, "sf0.01")
    landed = T.read_table(spark, root, T.LANDED_FILES)
    manifest = T.read_table(spark, root, T.FILE_MANIFEST)
    batch = workbooks.ingest_workbooks(spark, landed, manifest, os.path.join(workdir, "batch"))
    stream = LS.read_landed_stream(spark, T.table_path(root, T.LANDED_FILES))
    out, ckpt = os.path.join(workdir, "stream"), os.path.join(workdir, "ckpt")
    first = LS.stream_workbooks(spark, stream, manifest, out, ckpt)
    # A restart with nothing new adds nothing.
    again = LS.stream_workbooks(spark, LS.read_landed_stream(spark, T.table_path(root, T.LANDED_FILES)),
                                manifest, out, ckpt)
    want = sorted(map(tuple, batch.long.collect()), key=repr)
    assert sorted(map(tuple, first.collect()), key=repr) == want
    assert sorted(map(tuple, again.collect()), key=repr) == want
