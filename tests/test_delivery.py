"""Loading a delivery folder: repeated loads, missing files and failed writes.  All files are made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfsort.plans import delivery
from shelfsort.plans.delivery import load_delivery, load_log, loaded_rows, loaded_table
from shelfsort.plans.load import read_image_folder

PNG = b"\x89PNG rest"
LISTINGS = 'row_id,designation,description,productid,imageid\n1," A ""b"", c\nd ",NA,10,100\n1," A ""b"", c\nd ",NA,10,100\n2,nan,"",20,200\n'


@pytest.fixture
def folder(tmp_path) -> str:
    for name in ("image_train", "image_test"):
        os.makedirs(tmp_path / "in" / name)
    files = {"product_listings.csv": LISTINGS, "new_listings.csv": "row_id,designation,description,productid,imageid\n",
             "listing_codes.csv": "row_id,prdtypecode\n1,40\n1,40\n2,\n"}
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    (tmp_path / "in/image_train/image_100_product_10.jpg").write_bytes(PNG)
    (tmp_path / "in/image_train/image_200_product_20.jpg").write_bytes(b"broken")
    (tmp_path / "in/image_train/notes.txt").write_bytes(PNG)
    return str(tmp_path)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 5, 1, 12, minute, tzinfo=dt.timezone.utc)


def loaded(spark, folder: str) -> list[tuple]:
    return sorted(map(tuple, loaded_rows(spark, f"{folder}/store").collect()), key=str)


def test_a_repeated_load_leaves_the_same_rows(spark, folder):
    want = sorted([
        ("products_train", 1, ' A "b", c\nd ', None, 10, 100, None, None, None), ("products_train", 2, None, None, 20, 200, None, None, None),
        ("targets", 1, None, None, None, None, 40, None, None), ("targets", 2, None, None, None, None, None, None, None),
        ("images_train", None, None, None, 10, 100, None, "image_100_product_10.jpg", len(PNG))], key=str)
    for minute in (1, 2):
        load_delivery(spark, f"{folder}/in", f"{folder}/store", at(minute))
        assert loaded(spark, folder) == want
    assert bytes(loaded_table(spark, f"{folder}/store", "images_train").first().content) == PNG
    assert {(r.status, r.rejected_images) for r in load_log(spark, f"{folder}/store").collect()} == {("completed", 2)}


def test_image_files_are_listed_and_read_by_tasks(spark, folder):
    place = f"{folder}/in/image_train"
    os.makedirs(f"{place}/older")
    for name in ("_hidden.jpg", ".hidden.jpg", "older/image_1_product_1.jpg", "with blank é.jpg"):
        with open(f"{place}/{name}", "wb") as file:
            file.write(PNG)
    images = read_image_folder(spark, place)
    assert images.inputFiles() == []  # the driver has no list of them
    plain = spark.read.format("binaryFile").load(place).select("path", "modificationTime", "length", "content")
    assert sorted(map(tuple, images.collect())) == sorted(map(tuple, plain.collect()))
    assert {r.path.rsplit("/", 1)[1] for r in read_image_folder(spark, place, "*.txt").collect()} == {"notes.txt"}


def test_failed_loads_are_logged_and_leave_the_earlier_tables(spark, folder, monkeypatch):
    with pytest.raises(FileNotFoundError, match="lacks listing_codes.csv"):
        os.makedirs(f"{folder}/part")
        for name in ("product_listings.csv", "new_listings.csv", "image_train", "image_test"):
            os.symlink(f"{folder}/in/{name}", f"{folder}/part/{name}")
        load_delivery(spark, f"{folder}/part", f"{folder}/store", at(1))
    with pytest.raises(FileNotFoundError, match="no load"):
        loaded_rows(spark, f"{folder}/store")
    load_delivery(spark, f"{folder}/in", f"{folder}/store", at(2))
    before = loaded(spark, folder)

    def broken(*_):
        raise OSError("disk full")

    monkeypatch.setattr(delivery, "image_records", broken)
    with pytest.raises(OSError, match="disk full"):
        load_delivery(spark, f"{folder}/in", f"{folder}/store", at(3))
    assert loaded(spark, folder) == before
    log = load_log(spark, f"{folder}/store").orderBy("event_time").collect()
    assert [r.status for r in log] == ["failed", "completed", "failed"] and log[2].error_message == "disk full"
