from os.path import exists
from urllib.parse import urlparse

from routeforge.session import materialize, short_lived_intermediates


def folder(df):
    return urlparse(df.inputFiles()[0]).path.rsplit("/", 1)[0]


def test_tables_of_a_block_go_at_its_end(spark):
    lasting = materialize(spark.range(3))
    with short_lived_intermediates(spark):
        passing = materialize(spark.range(4))
        where = folder(passing)
        assert passing.count() == 4 and exists(where)
    assert not exists(where)
    assert lasting.count() == 3
