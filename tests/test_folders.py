from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tarnview.folders import Folder, get_scratch_folder
from tarnview.lake.journal import Journal


def test_user_supplied_folder_is_never_deleted_or_moved(spark, tmp_path):
    user_folder = Folder(spark, str(tmp_path / "given"))
    user_folder.write_json("precious.json", {"kept": True})
    assert not user_folder.discard()
    with pytest.raises(ValueError, match="not made by this run"):
        user_folder.publish_as(Folder(spark, str(tmp_path / "elsewhere")))
    assert user_folder.read_json("precious.json") == {"kept": True}


def test_temporary_folder_is_deleted_on_error(scratch):
    with pytest.raises(ZeroDivisionError), scratch.temporary() as folder:
        folder.write_json("half.json", {})
        raise ZeroDivisionError
    assert scratch.names() == []


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert get_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_folder(session)


def test_exactly_one_concurrent_writer_publishes_entry(scratch):
    def publish(writer):
        journal = Journal(scratch)
        with journal.draft() as draft:
            return journal.publish(draft, 1, {"writer": writer})

    with ThreadPoolExecutor(8) as pool:
        (published_entry,) = filter(None, pool.map(publish, range(8)))
    assert Journal(scratch).latest().record == published_entry.record
    assert (scratch / 1).names() == ["record.json"] and (
        scratch / "drafts"
    ).names() == []


def test_publishes_entries_on_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./data", tmp_path.as_uri()
    )
    journal = Journal(Folder(spark, "viewfs://lake/data/journal"))
    for writer, should_succeed in (("first", True), ("second", False)):
        with journal.draft() as draft:
            assert bool(journal.publish(draft, 1, {"writer": writer})) == should_succeed
    assert [entry.record for entry in journal.entries()] == [{"writer": "first"}]


def test_journal_position_only_moves_forward(scratch):
    journal = Journal(scratch)
    for position in (-4, 9, 10, 2):
        journal.move_to(position, {})
    assert [entry.number for entry in journal.entries()] == [10]
