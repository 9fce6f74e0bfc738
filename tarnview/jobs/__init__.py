"""Jobs for the sales data lake. Each takes a warehouse and its input; they share only persisted tables.

Functions that return a `StreamJob` set up their tables eagerly. Processing begins when the job is
run or started.
"""
