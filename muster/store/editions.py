"""Exports to a fixed path that downstream systems can read without knowing the store layout."""

import re

from pyspark.sql import DataFrame

from muster.store.files import FileSystem


def publish(df: DataFrame, output_dir: str, file_format: str, extension: str) -> None:
    """Write ``df`` to numbered part files in ``output_dir``, preserving row order.

    The new export is fully staged before it replaces the previous one, one part file at a time.
    Nothing in the directory is deleted: leftover part files are truncated, and files with other
    names are left untouched.
    """
    fs = FileSystem(df.sparkSession, output_dir)
    with fs.folder_for_block(f"{output_dir}/_drafts") as staging_dir:
        staging_path = f"{staging_dir}/parts"
        df.write.save(staging_path, file_format)
        staged_names = sorted(
            name for name in fs.names(staging_path) if name.startswith("part-")
        )
        target_names = [
            f"part-{index:06d}.{extension}" for index in range(len(staged_names))
        ]
        for name, target_name in zip(staged_names, target_names):
            fs.replace(f"{staging_path}/{name}", f"{output_dir}/{target_name}")
    for name in set(fs.names(output_dir)) - set(target_names):
        if re.fullmatch(rf"part-[0-9]{{6}}\.{extension}", name):
            fs.empty(f"{output_dir}/{name}")
