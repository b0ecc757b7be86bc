"""roofkit: Spark jobs that turn nested roof site models into flat tables.

Site models describe the roofs of solar installations as deeply nested JSON
documents (site -> buildings -> mounting planes -> rings -> edges, plus
obstructions).  roofkit unnests them into flat mounting-plane, obstruction and
building-outline tables, cleans missing-value sentinels, gates document
versions, computes exact roof-area statistics per material and site, and
corrects pitch and azimuth angles -- all as declarative Spark DataFrame plans.

Layout:
    sources/    readers and writers (parquet tables, landed JSON, CSV)
    functions/  column expressions (sentinel cleaning, number parsing, clamping)
    operators/  generic DataFrame operators (unnesting, dedup, describe)
    plans/      the site-model jobs built from the operators
    streaming/  continuous ingestion of landed files
"""

__version__ = "0.1.0"
