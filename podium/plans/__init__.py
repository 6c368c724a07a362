"""End-to-end jobs and reports built from the operators.

Each function takes and returns DataFrames; ``podium.jobs`` wraps them for a
tables folder.

* ``lake`` — landing CSV lines → bronze → silver → gold ``avg_stats``
* ``enrichment`` — topic-rule averages, message decoding, replay and fan-out
* ``comparison`` — where the topic-rule and lake-rule averages disagree
* ``results`` — medal tables, participation, event sizes, skew and match reports
* ``profiles`` — column cleaning, casts and value-form profiles of the athlete tables
* ``physique`` — body-mass and medalist height reports
* ``history`` — snapshots, run summaries and drift of the aggregate table
* ``topic_quality`` — field profile, lateness, quarantine and reconciliation of the topic
* ``landing_quality`` — line counts, bad lines and inferred schemas of the landed extracts
* ``sketches`` — distinct counts, frequent events and quantiles in bounded memory
* ``identity`` — which bio rows and result names denote the same person
* ``impute`` — filling missing or unusable heights and weights
"""
