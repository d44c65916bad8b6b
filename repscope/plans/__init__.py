"""repscope.plans"""
