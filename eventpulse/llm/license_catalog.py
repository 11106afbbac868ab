"""Built-in catalog of licenses and one-line license notices."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.llm.licenses import compute_license_digests

# License names used in notices, keyed by SPDX identifier.
NAMES = {
    "0BSD": ("0BSD", "BSD Zero Clause"),
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "MPL-2.0": (
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
}
GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Notices have the form: <subject> <verb> <article> <license name> ["License"].
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed under", "released under", "distributed under")
NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# Precomputed ``compute_license_digests`` output for the published texts of long licenses. Those
# with an "END OF TERMS AND CONDITIONS" line are often truncated just after or before it, so they
# have three digests.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ),
    "CC0-1.0": ("adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",),
    "GFDL-1.2-only": (
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    "GFDL-1.3-only": (
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    "GPL-1.0-only": (
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
        "04f488441b2c0a35f6545e2574f88e423ab9275e759fbfebe002fa4f0a55cf49",
    ),
    "GPL-2.0-only": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ),
    "GPL-3.0-only": (
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
        "3e53a83c74ab393a8f728c2c198e6894787a308a4bff00e3fb9ab649f4e61b79",
    ),
    "LGPL-2.0-only": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    "LGPL-2.1-only": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7",),
    "MPL-2.0": ("8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",),
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` (SPDX ID) and ``digest`` rows; extend with ``compute_license_digests``."""
    precomputed_rows = [
        (spdx_id, digest)
        for spdx_id, digests in LONG_LICENSE_DIGESTS.items()
        for digest in digests
    ]
    return compute_license_digests(_build_short_license_texts(spark)).union(
        _table(spark, precomputed_rows)
    )


def _build_short_license_texts(spark: SparkSession) -> DataFrame:
    names = _build_license_names()
    texts = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    texts += [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in names]
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=str):
        spdx_id = file.name.removesuffix(".txt").removesuffix("_header")
        titles = product(
            ("", "The "), names.get(spdx_id, ()), (" License", f" License ({spdx_id})")
        )
        body = file.read_text(encoding="utf-8")
        texts += [(spdx_id, f"{''.join(title)}\n\n{body}") for title in ("", *titles)]

    names_df = _table(
        spark, [(spdx_id, name) for spdx_id in names for name in names[spdx_id]]
    )
    prefixes = [
        " ".join(words)
        for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES)
    ]
    notices = (
        names_df.withColumn("opening", F.explode(F.lit(prefixes)))
        .withColumn("closing", F.explode(F.lit(["", "License"])))
        .select("license", F.concat_ws(" ", "opening", "text", "closing").alias("text"))
    )
    return _table(spark, texts).unionByName(notices)


def _build_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(NAMES)
    for short_name, (full_name, versions) in GNU_FAMILIES.items():
        for version in versions:
            long_form = (
                f"{full_name}, version {version}",
                f"{full_name} v{float(version)}",
            )
            names[f"{short_name}-{float(version)}-only"] = (
                f"{short_name}v{version}",
                *long_form,
            )
    for (short_name, full_name), (version, scope) in product(
        CREATIVE_COMMONS_TERMS.items(), (("3.0", "Unported"), ("4.0", "International"))
    ):
        long_form = f"Creative Commons {full_name} {version}"
        names[f"CC-{short_name}-{version}"] = (
            f"CC {short_name} {version}",
            long_form,
            f"{long_form} {scope}",
        )
    return names


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Build a DataFrame from literals; ``createDataFrame`` on a list would use Python workers."""
    licenses, texts = (F.lit(list(column)) for column in zip(*rows))
    entries = F.inline(F.arrays_zip(licenses, texts))
    return spark.range(1, numPartitions=1).select(entries).toDF("license", "text")
