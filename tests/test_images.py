from struct import pack
from zlib import compress, crc32

from runcast.plans.palette import image_file_pixels


def test_files_that_are_no_images_are_reported(spark, tmp_path):
    chunk = lambda kind, data: pack(">I", len(data)) + kind + data + pack(">I", crc32(kind + data))
    png = lambda kind, data: b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", pack(">IIBBBBB", 2, 1, 8, kind, 0, 0, 0)) + chunk(b"IDAT", compress(b"\0" + bytes(data))) + chunk(b"IEND", b"")
    whole = png(6, [255, 128, 0, 255, 0, 0, 200, 127])
    files = {"7.png": whole, "8.png": png(2, [1, 2, 3, 4, 5, 6]), "9.png": png(0, [9, 200]), "10.png": b"", "11.png": whole[:40], "notes.png": b"text"}
    folder = tmp_path / "images"
    folder.mkdir()
    for name, data in files.items():
        (folder / name).write_bytes(data)
    rows = image_file_pixels(spark, f"file://{folder}")
    assert sorted(map(tuple, rows.collect())) == [
        (7, 0, 0, 255, 128, 0, 255), (7, 1, 0, 0, 0, 200, 127), (8, 0, 0, 1, 2, 3, 255), (8, 1, 0, 4, 5, 6, 255), (9, 0, 0, 9, 9, 9, 255), (9, 1, 0, 200, 200, 200, 255),
    ]
    report = spark.read.parquet(rows.inputFiles()[0].rsplit("/", 2)[0] + "/unreadable")
    assert {r.path.rsplit("/", 1)[1] for r in report.collect()} == {"10.png", "11.png", "notes.png"}
