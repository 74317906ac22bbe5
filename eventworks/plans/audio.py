"""Speech signal-to-noise ratio from WAV files and frame labels.

Each file is a 44-byte header followed by little-endian 16-bit samples; a frame is
10 ms (10 x kHz samples).  Frame energies are computed per file with NumPy inside Spark
tasks (files are spread over tasks; one file never spans tasks), labels are parsed into
a (utterance, frame, noise) table, and the ratio is a grouped aggregate over the joined
frames: 10 * log10(mean speech energy / mean noise energy), 100 when there is no noise
frame and -100 when there is no speech frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER_BYTES = 44
# Label codes that mark a noise (non-speech) frame.
NOISE_LABELS = (2057, 2058, 2059)
# Start value of the noise energy sum, which keeps the ratio finite.
NOISE_FLOOR = 1e-8

ENERGY_SCHEMA = "utterance string, frame int, energy double"


def _energies(khz: int):
    per_frame = 10 * khz

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for utt, content in zip(pdf["utterance"], pdf["content"]):
                samples = np.frombuffer(bytes(content)[HEADER_BYTES:], dtype="<i2").astype(np.int64)
                frames = len(samples) // per_frame
                energy = (samples[: frames * per_frame].reshape(frames, per_frame) ** 2).sum(axis=1).astype(np.float64)
                out.append(pd.DataFrame({"utterance": utt, "frame": np.arange(frames, dtype=np.int32), "energy": energy}))
            yield pd.concat(out) if out else pd.DataFrame({"utterance": [], "frame": [], "energy": []})

    return run


def frame_energies(files: DataFrame, khz: int = 16) -> DataFrame:
    """(utterance, frame, energy) from (utterance, content) rows of WAV bytes."""
    return files.select("utterance", "content").mapInPandas(_energies(khz), ENERGY_SCHEMA)


def parse_labels(spark: SparkSession, path: str) -> DataFrame:
    """(utterance, frame, noise) from label files: an ``id: <name>`` line followed by a line
    ``index count label ...``; codes 2057-2059 mean noise."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("f"), "value")
    lines = files.select("f", F.posexplode(F.split("value", "\n")).alias("n", "line")).where(F.trim("line") != "")
    w = Window.partitionBy("f").orderBy("n")
    tagged = lines.withColumn("prev", F.lag("line").over(w)).where(~F.col("line").startswith("id:") & F.col("prev").startswith("id:"))
    parsed = tagged.select(
        F.trim(F.split("prev", ":", 2)[1]).alias("utterance"), F.split(F.trim("line"), " +").alias("t")
    )
    codes = parsed.select("utterance", F.posexplode(F.slice("t", 3, F.size("t"))).alias("frame", "code"))
    return codes.select("utterance", F.col("frame").cast("int"), F.col("code").cast("bigint").isin(list(NOISE_LABELS)).alias("noise"))


def speech_snr(energies: DataFrame, labels: DataFrame) -> DataFrame:
    """SNR in decibels per utterance from labelled frame energies."""
    j = energies.join(labels, ["utterance", "frame"])
    g = j.groupBy("utterance").agg(
        F.sum(F.when(F.col("noise"), F.col("energy"))).alias("noise_sum"), F.count_if("noise").alias("noise_n"),
        F.sum(F.when(~F.col("noise"), F.col("energy"))).alias("speech_sum"), F.count_if(~F.col("noise")).alias("speech_n"),
    )
    noise = (F.lit(NOISE_FLOOR) + F.coalesce(F.col("noise_sum"), F.lit(0.0))) / F.col("noise_n")
    speech = F.col("speech_sum") / F.col("speech_n")
    snr = F.when(F.col("noise_n") == 0, F.lit(100.0)).when(F.col("speech_n") == 0, F.lit(-100.0)).otherwise(
        F.lit(10.0) * F.log10(speech / noise)
    )
    return g.select("utterance", snr.alias("snr"), "speech_n", "noise_n")
