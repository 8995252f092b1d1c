"""Files that tasks write lie in the shared work folder, whatever file system it is in."""

from __future__ import annotations

from glassline.llm import tables


def test_folders_follow_the_default_file_system(spark, monkeypatch):
    docs = spark.range(1)
    files, root = tables.open_folder(tables.shared_folder(docs, "blocks"))
    assert files.type_name == "local" and root.startswith("/tmp/run-")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "hdfs://made-up-host:8020")
    try:
        monkeypatch.setattr(tables, "fresh_work_path", lambda *parts: "/shared/blocks")
        assert tables.shared_folder(docs, "blocks") == "hdfs://made-up-host:8020/shared/blocks"
        monkeypatch.setattr(tables, "fresh_work_path", lambda *parts: "s3a://shared/blocks")
        assert tables.shared_folder(docs, "blocks") == "s3a://shared/blocks"
    finally:
        settings.set("fs.defaultFS", before)
