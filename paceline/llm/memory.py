"""Limit driver memory usage in jobs that run many short queries."""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from paceline.llm.arrays import release_memory


def release_driver_memory(spark: SparkSession) -> None:
    """Return the driver's freed native memory to the OS, in both Python and the JVM.

    Planning many distinct queries causes heavy JIT compilation. The C allocator retains the
    compiler's working memory, which counts against the container limit even though it is unused.
    """
    release_memory()
    # Best effort: not every JVM supports this command, and results do not depend on it.
    with suppress(Py4JError):
        java_lang = spark._jvm.java.lang
        jmx = spark._jvm.javax.management
        invoke_args = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
        invoke_args[0] = jmx.ObjectName("com.sun.management:type=DiagnosticCommand")
        invoke_args[1] = "systemTrimNativeHeap"
        # Py4J cannot access the implementing class, so look up the method on the interface.
        methods = java_lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
