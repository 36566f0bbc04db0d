"""quarry: Spark-native cleaning, profiling and analysis of tabular business data.

The package is a set of DataFrame-to-DataFrame operators (``quarry.operators``), column
expressions (``quarry.functions``), table loaders (``quarry.sources``), ready-made analyses
and whole jobs built from them (``quarry.plans``) and incremental versions fed by streams
(``quarry.streaming``).  Everything runs as ordinary Spark DataFrame plans, so Catalyst
prunes columns, pushes filters to the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
