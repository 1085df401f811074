"""Read and planning jobs honour a scope of grade, material, network and box."""

import pytest

from frames import data_dir
from pipewise.operators.scope import Scope
from pipewise.plans import reads


@pytest.fixture(scope="module")
def narrow(spark):
    root = data_dir("sf0.001")
    network = reads.network_catalog(spark, root).filter("is_default").first()
    lat, lon = network["center_lat"], network["center_lon"]
    return root, Scope(network["network_id"], (2, 3, 4, 5), "PVC", 2010, (lon, lat - 1, lon + 1, lat + 1))


def test_unknown_network_is_an_error(spark, narrow):
    with pytest.raises(ValueError):
        reads.scope_kpis(spark, narrow[0], scope=Scope("nowhere"))
