"""SHA-256 digests of the canonical forms of long licence texts.

Each text is there whole, and without what follows its terms; GNU texts also with former addresses of
their publisher, and the Apache licence with its copyright line filled in.
"""

from __future__ import annotations

#: The length of the longest form.
LONGEST = 33409

DIGESTS = {
    "4bc3c949c895ead14c0dc8c6e33fd6ed118359acaad7c084c4d563cd526a878d": "Apache-2.0",
    "045649cdaf85384ba827242062f2f3b36409835c98d297e25177cb1faf7c2847": "Apache-2.0",
    "6ed232a1aaf66db92997c53c056b853f2a64b9f74585489f71cbae1bb4d6d166": "Apache-2.0",
    "108490d21e2d3edc9128233e48fabc169818d0c7c5f0bbdd58231a367d2d6c87": "Apache-2.0",
    "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702": "Artistic-1.0-Perl",
    "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f": "CC0-1.0",
    "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71": "GFDL-1.2",
    "93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6": "GFDL-1.3",
    "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224": "GPL-1.0",
    "6b8aa061ab2468f72680f44d91b7b093a92b1f5b12af8a9ff0e0efa0f1ad9d32": "GPL-1.0",
    "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70": "GPL-1.0",
    "d3f2fd6ccabfae9813d009b1230c846c9d2184c61967399bebf30901e2c80155": "GPL-1.0",
    "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc": "GPL-1.0",
    "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821": "GPL-2.0",
    "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34": "GPL-2.0",
    "acaf68e303fe7610fff5b930bace57b87821d132bc434f4a104512da48f8bb6c": "GPL-2.0",
    "ba8b5323b72bf2f2c5d07074133b38292e0fa23fde8fa48771ba8a04cccacddd": "GPL-2.0",
    "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808": "GPL-2.0",
    "b1abfb46077acd6c0450274e16fe4cb4610ec546c090c5977a069c5f74340774": "GPL-2.0",
    "58f387b55eb95a9c5a6ef16e9064e1bfa9420a69181c677ee6eddf6ed1397cfd": "GPL-2.0",
    "1188bd946c8b086fe6ea384131bc5e4725728e74e0fe1902762c9c87ec4bd36a": "GPL-2.0",
    "78e9c9f811bd1ba04ed6d619d3e51a759305d2f124cee9defa3535ba4a24bd25": "GPL-2.0",
    "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191": "GPL-3.0",
    "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68": "GPL-3.0",
    "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636": "GPL-3.0",
    "feb45efa998ac9d6ca85b1b2b7dfb124a14b1e88f579d2de38fe3a7970ce7380": "LGPL-2.0",
    "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1": "LGPL-2.0",
    "cbc927caf696ef44b2fbebe29ffa45a5fccf0a64c78f2b85678a11032ebb3318": "LGPL-2.0",
    "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b": "LGPL-2.0",
    "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2": "LGPL-2.0",
    "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260": "LGPL-2.0",
    "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908": "LGPL-2.0",
    "d40504a2bf1a1a86ee76e642ced31126577d21774b1ac0a222ce730ec78d7108": "LGPL-2.0",
    "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2": "LGPL-2.0",
    "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df": "LGPL-2.1",
    "0de2e3ba00ed5f309ce9d71663e50ea414063f6e46865f2d80d4ad038f268c87": "LGPL-2.1",
    "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4": "LGPL-2.1",
    "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421": "LGPL-2.1",
    "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb": "LGPL-2.1",
    "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891": "LGPL-2.1",
    "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47": "LGPL-2.1",
    "3bde1ca18489d8594a2c0c04b5ae1003c1795d1680675f4ef758325e1e1c3169": "LGPL-2.1",
    "925c28788af11361f32b5b10dbeb4454be64e8448ed4a7c0926618a5d8a85bfb": "LGPL-2.1",
    "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be": "LGPL-3.0",
    "1cfb6cca26abe2169c9c61164807107b2d4a0b64955a2cf2de46fad3483acda1": "MPL-1.1",
    "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9": "MPL-2.0",
}
