import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import types as T

from vaultkit.functions.hashing import hash_diff


def test_hash_rendering(spark):
    schema = T.StructType([T.StructField("b_text", T.StringType()), T.StructField("a_num", T.DecimalType(18, 2)),
                           T.StructField("c_flag", T.BooleanType()), T.StructField("d_day", T.DateType()),
                           T.StructField("e_int", T.IntegerType())])
    rows = [("x|y\\z", Decimal("5.00"), True, dt.date(2024, 1, 2), 7),
            ("None", Decimal("-19.99"), False, None, None),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(hash_diff(schema, schema.names)).collect()]
    texts = ["5.00|x\\|y\\\\z|True|2024-01-02|7", "-19.99|\\None|False|None|None",
             "None|None|None|None|None"]
    assert got == [hashlib.md5(t.encode()).hexdigest() for t in texts]
    assert got[1] != got[2]
