"""Warehouse builders and analyses.

* ``dimensions``, ``fact``, ``warehouse`` -- the star schema and its gated build.
* ``analytics`` -- arrivals by destination, origin, port, age, stay and time.
* ``climate`` -- warming rates, anomalies and their link to arrivals.
* ``records`` -- repeats, validation, code bucketing, decoding and sketches.
* ``travellers`` -- linked traveller groups and visit frequency.
* ``forecast`` -- next month's arrivals per origin.

The ``.sql`` files beside the modules state, in DuckDB SQL over the raw
tables, what some of the jobs return; the tests compare the jobs with them.
"""
