"""Make this package importable on Python workers.

Python-side operators (``applyInPandas``, ``mapInPandas``) reference
functions of this package by module name. On a cluster the package is
installed or passed with ``--py-files``; in a local session started from a
source checkout it is zipped once and added with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_shipped: set[int] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Add the package to the session's Python path once per context."""
    sc = spark.sparkContext
    if id(sc) in _shipped:
        return
    _shipped.add(id(sc))
    if not sc.master.startswith("local"):
        return
    if os.environ.get("PYTHONPATH", "") and any(
        os.path.isdir(os.path.join(p, "panelcast")) for p in os.environ["PYTHONPATH"].split(os.pathsep)
    ):
        return
    from panelcast.session import checkpoint_root, local_path

    data, digest = _package_zip()
    folder = os.path.join(local_path(checkpoint_root(spark)), "panelcast-pyfiles")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"panelcast-{digest}.zip")
    if not os.path.exists(path):
        with open(path + ".part", "wb") as fh:
            fh.write(data)
        os.replace(path + ".part", path)
    sc.addPyFile(path)
