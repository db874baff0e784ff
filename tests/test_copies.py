import pytest

from tests.support import values
from tillhouse.operators.frames import literal_frame
from tillhouse.privacy.erasure import erase_deleted_ids
from tillhouse.session import overridden
from tillhouse.sources.copies import overwrite_files
from tillhouse.sources.files import Files
from tillhouse.sources.warehouse import Warehouse

CHECKSUM_FS_CONFIG = {
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def test_erasure_overwrites_files_and_checksums_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Files, "copy", lambda *_: pytest.fail("a file was copied outside the tasks")
    )
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    table = warehouse.table("master.users")
    with overridden(spark, CHECKSUM_FS_CONFIG):
        # The users are synthetic. The first is masked only in the latest table version.
        for source_id in ("U1", "U1", None):
            users = [("a", source_id), ("b", "U2")]
            table.replace(
                literal_frame(
                    spark, users, "user_master_id string, source_user_id string"
                ).coalesce(1)
            )
        assert erase_deleted_ids(warehouse) == {"master.users": 2}
        assert len(list(tmp_path.rglob(".*.parquet.crc"))) == 3
        assert (
            values(spark.read.parquet(f"{table.path}/data/*"))
            == [("a", None)] * 3 + [("b", "U2")] * 3
        )


def test_copies_file_not_visible_to_executors(spark, tmp_path):
    source = tmp_path / "new"
    target = tmp_path / "unseen"
    source.write_text("content")
    overwrite_files(
        literal_frame(
            spark, [(source.as_uri(), target.as_uri())], "source string, target string"
        )
    )
    assert target.read_text() == "content"
