"""metroflow: urban-rail passenger-flow analytics on Spark DataFrames.

Fare-gate taps become trips and origin-destination (OD) matrices; station, section and timetable tables become a
routable network; demand is spread over the K cheapest routes with a logit model, placed in time and summed into
section, station, transfer and line flows, loads and corridor attribution, in batch and with Structured Streaming.
"""
