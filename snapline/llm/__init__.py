"""Operations that prepare text for training language models, as Spark jobs.

Every module takes DataFrames of documents or conversations and returns
DataFrames. Nothing outside this package imports it.
"""

from snapline.session import ship_with_tasks

# Python workers receive the functions of this package with their tasks.
ship_with_tasks(__name__)
