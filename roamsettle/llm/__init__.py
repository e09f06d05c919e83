"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each one to whole stored tables. Nothing else in the library imports this
package.
"""
