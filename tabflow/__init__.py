"""tabflow: tabular binary classification on Spark.

Schema-generic DataFrame operators that load and clean passenger-style tables,
derive and encode features, train and tune random forests, compute evaluation
metrics, score tables and streams, test for distribution drift with an exact
distributed two-sample Kolmogorov-Smirnov test and retrain when data has moved.

Subpackages:

* ``sources``   - table schemas, Parquet/CSV readers and writers, model store
* ``functions`` - column expressions (derived fields, keyed hashes, JSON checks,
                  KS p-values)
* ``operators`` - DataFrame -> DataFrame operators (preparation, ordered
                  running counts, drift, metrics, encoding, training, registry,
                  request validation)
* ``plans``     - end-to-end jobs that read tables from a folder and chain
                  operators (prepare, train, evaluate, register, retrain)
* ``streaming`` - Structured Streaming jobs over the scoring-request stream
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
