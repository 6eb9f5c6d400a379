from itertools import product

from lintel.operators.packing import pack_texts, unpack_texts
from tests.helpers import make_df

# Synthetic values chosen to collide with the control characters used by the packed encoding.
TEXTS = [
    None,
    "",
    "\x00",
    "\x01",
    "\x02",
    "\x020",
    "\x021",
    "\x022",
    "\x02\x00",
    "\x03",
    "a",
    "a\x00",
    "a\x01b",
    "😀",
]


def test_packing_preserves_sort_order_and_round_trips(spark):
    columns = ["a", "b", "c"]
    df = make_df(spark, "a string, b string, c string", list(product(TEXTS, repeat=3)))
    packed_df = pack_texts(df, columns)
    assert (
        unpack_texts(packed_df.orderBy(*packed_df.columns), columns).collect()
        == df.orderBy(*columns).collect()
    )
