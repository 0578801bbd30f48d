"""seatwise: Spark analytics for scheduled passenger transport and its seat tickets.

The library works on six tables (users, employees, buses, routes, schedules, tickets)
plus the request logs that change them. Every public function takes and returns Spark
DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
