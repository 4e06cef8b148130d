"""End-to-end jobs over a folder of tables: prepare, train, evaluate, register, retrain."""
