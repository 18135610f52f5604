"""Inputs and outputs: tables, raw CSV exports, request streams, Kafka and the model store."""
