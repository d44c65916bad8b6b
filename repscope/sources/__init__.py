"""repscope.sources"""
