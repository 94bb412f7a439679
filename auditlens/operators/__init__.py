"""The analyses, as functions from DataFrames to a DataFrame.

Results are unordered, because sorting a large result costs a shuffle that most callers do not
need. Where order is the point, it is a `position` column or a top-n with a fixed tie-break.

Most operators only build a plan. Those that follow events in order, place addresses or search
along links also run jobs when called, to save an intermediate table or to sample heavy keys.
"""
