"""Jobs: sources, operators and models put together.

``medallion`` runs the whole chain on a warehouse. The other modules hold single jobs, each a
function of a session and the folder of the input tables that returns a DataFrame.
"""
