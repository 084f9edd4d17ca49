"""Deliveries taken in as a stream (:mod:`churnlab.streaming.panel_store`).

Churn is the absence of a row, so labels and history are recomputed from
the panel store in batch; only the arrival of monthly files is a stream.
"""
